"""Bills, invoices, payouts and disputes, converted to USD at the applicable exchange rates."""
