"""Customer service reports covering phone calls, the support desk and deliveries."""
