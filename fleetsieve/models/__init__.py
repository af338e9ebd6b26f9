"""Models fitted to fleet data and feeds."""
