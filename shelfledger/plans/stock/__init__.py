"""Stock reports: weekly balances and their exports, store ledgers, ageing and transfers."""
