"""Reports on rides, drivers, passengers, revenue and geography."""
