"""Reports on sales by product and location, and on customer retention."""
