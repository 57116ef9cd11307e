"""Sources and sinks: source tables, the partitioned lake, listings and catalogs."""
