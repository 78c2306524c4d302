"""DataFrame -> DataFrame operators of the risk engine."""
