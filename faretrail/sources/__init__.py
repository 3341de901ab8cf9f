"""Sources and sinks: raw zone, bronze table, CSV seeds, layered warehouse."""
