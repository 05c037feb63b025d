"""Data sources and sinks: input tables, the landing folder, datasets, keyed tables and topics."""
