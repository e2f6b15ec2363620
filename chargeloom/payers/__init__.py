"""Map payer name variants to canonical payers and maintain the quality of that mapping."""
