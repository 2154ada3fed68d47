CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.2 THEN 'investigate' ELSE 'drift' END
