"""Models of energy usage and viewer likes."""
