"""Models trained on the Gold layer: forecasts, calibrations, clusters, faults and surfaces."""
