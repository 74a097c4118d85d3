"""DataFrame -> DataFrame operators of the telemetry job."""
