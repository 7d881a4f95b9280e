"""DataFrame -> DataFrame operators: windows, features, odds, lineups, metrics."""
