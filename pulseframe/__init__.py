"""pulseframe: wearable sleep, recovery and training analytics on Spark."""
