SELECT 'organizations' AS table_name, 'partner_id' AS column_name, id
FROM organizations WHERE partner_id IS NULL
UNION ALL SELECT 'organizations', 'current_plan_id', id FROM organizations WHERE current_plan_id IS NULL
UNION ALL SELECT 'users', 'primary_organization_id', id FROM users WHERE primary_organization_id IS NULL
UNION ALL SELECT 'counterparties', 'organization_id', id FROM counterparties WHERE organization_id IS NULL
UNION ALL SELECT 'bills', 'organization_id', id FROM bills WHERE organization_id IS NULL
UNION ALL SELECT 'payments', 'amount_usd', id FROM payments WHERE amount_usd IS NULL
