"""Models built on the price series: roll timing, trend fits, regimes, co-movement groups and chart similarity."""
