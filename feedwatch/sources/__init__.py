"""Sources: landed poll files, and decoders for rail XML and GTFS-Realtime payloads."""
