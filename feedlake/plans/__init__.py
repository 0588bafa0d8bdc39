"""Jobs that write data: the bronze, silver, gold and publish loads, and table maintenance."""
