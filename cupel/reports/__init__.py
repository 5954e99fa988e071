"""Reports on customer behaviour, product performance and sales trends."""
