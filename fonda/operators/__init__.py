"""DataFrame -> DataFrame operators over the lake's tables."""
