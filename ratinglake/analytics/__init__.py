"""Reports over the current businesses, reviews and users."""
