"""General-purpose DataFrame operators for labelled time series and graphs."""
