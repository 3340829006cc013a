"""Sources and sinks. Each module implements reads and writes for one storage format."""
