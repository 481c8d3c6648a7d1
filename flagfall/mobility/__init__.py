"""Fleet mobility analytics: travel times, fleet load, wait times and the zone network."""
