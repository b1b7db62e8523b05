"""DataFrame-to-DataFrame operators: keyed merges, the mart, cards, diagnostics, quality."""
