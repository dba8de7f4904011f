"""Airport network analysis: connections, journeys, hubs and sub-networks."""
