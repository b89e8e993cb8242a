"""Models trained on fleet data. Each is fitted on historical or labelled rows and applied to the remaining rows."""
