"""Loading and maintaining the warehouse: staging, dimensions, facts, the view and the mart."""
