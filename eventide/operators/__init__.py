"""DataFrame -> DataFrame operators: windows, rankings, joins, watermarks and
lateness, timers, event patterns and changelogs."""
