"""Sources and sinks: landed tables, message topics (Kafka or a folder in
the broker's record layout), raw feed lines and the shared work folder."""
