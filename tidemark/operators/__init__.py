"""DataFrame operators: windows, rankings, rolling aggregates, joins, detectors, sinks."""
