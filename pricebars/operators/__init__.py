"""DataFrame -> DataFrame operators over bars, payloads and snapshots."""
