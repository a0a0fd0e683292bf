"""``DataFrame -> DataFrame`` building blocks of loads, checks and reports."""
