"""DataFrame -> DataFrame steps: lake, mart, reports, history and recommendations."""
