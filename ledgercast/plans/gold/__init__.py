"""Gold layer: one static row per account and a contiguous monthly series of its cash flows, balances and trends."""
