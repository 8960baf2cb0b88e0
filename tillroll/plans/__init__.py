"""Reports over the model: trends, products, cancellations, regions, customers and audits."""
