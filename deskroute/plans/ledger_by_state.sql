-- Stored ledger rows in state 2.
SELECT request_id, agent_id, state_id, assigned_at FROM ledger WHERE state_id = 2
