-- The model's inputs, one value per row.
-- uses: model_features
FROM model_features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (account_id, reference_month))))
