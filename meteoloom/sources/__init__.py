"""Reading inputs, parsing payloads, publishing tables and writing extracts."""
