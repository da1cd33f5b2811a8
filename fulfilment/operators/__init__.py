"""DataFrame -> DataFrame operators; each runs unchanged on batch and streaming frames unless noted."""
