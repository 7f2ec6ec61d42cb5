"""The star schema: five dimensions and one fact row per driver and race."""
