-- The stored ledger as it is.
SELECT request_id, agent_id, state_id, assigned_at FROM ledger
