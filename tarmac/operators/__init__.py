"""DataFrame -> DataFrame operators over the arrival panel."""
