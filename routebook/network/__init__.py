"""Graph analyses of transit networks: topology, journeys and transfers."""
