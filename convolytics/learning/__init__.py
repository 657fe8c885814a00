"""Machine learning: encoders, clustering, projections, nearest neighbours and prediction."""
