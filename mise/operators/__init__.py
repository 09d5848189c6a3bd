"""DataFrame-to-DataFrame operators on the action log and its deliveries."""
