"""The three CRM feeds (profiles, orders, abandoned carts) and their shared transformations."""
