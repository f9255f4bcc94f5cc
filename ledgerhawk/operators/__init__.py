"""DataFrame-to-DataFrame operators of the warehouse load and the fraud report."""
