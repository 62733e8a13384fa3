"""DataFrame operators over the chain tables."""
