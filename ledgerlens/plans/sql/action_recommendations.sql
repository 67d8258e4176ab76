-- uses: action_codes
-- Advised actions per business with their position.
SELECT business_id, (generate_subscripts(codes, 1))::INT AS position, unnest(codes) AS code FROM action_codes
