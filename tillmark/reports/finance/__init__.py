"""Finance reports: card volume and cost, merchants, and payment margins."""
