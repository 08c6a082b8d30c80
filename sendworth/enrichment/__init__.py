"""Transform raw invoice lines into priced transfers: clean, aggregate, route and price."""
