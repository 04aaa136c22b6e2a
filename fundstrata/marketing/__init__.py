"""Marketing platform data: the latest state of each entity and email performance metrics."""
