"""Outputs: text records, hourly folders, feed exports and the console tap."""
