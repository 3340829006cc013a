"""Models trained on fleet data. Features are computed in Spark; only fitted weights are collected to the driver."""
