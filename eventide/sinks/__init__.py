"""Sinks: files and tables, message topics, key-value hashes, search indexes
and database tables. Each sink is a DataFrame transform that shapes the rows
the target receives plus a thin writer; writers batch per partition and are
safe to replay."""
