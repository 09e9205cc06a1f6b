"""Queue and code table maintenance. Jobs commit atomically, so interruptions never lose or duplicate data."""
