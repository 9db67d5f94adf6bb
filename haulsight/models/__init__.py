"""Statistical and machine learning models of incidents, costs and driving behaviour."""
