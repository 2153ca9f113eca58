"""DataFrame-to-DataFrame operators over the wallet tables."""
