"""Reports on email campaigns, paid acquisition and recruiting."""
