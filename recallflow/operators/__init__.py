"""DataFrame-to-DataFrame operators over traces, listings and requests."""
