"""Sources and sinks: tables, topic messages, the file archive, synthetic traffic."""
