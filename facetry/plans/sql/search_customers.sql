-- Shoppers whose name, email or phone contains 'rao' case-insensitively.
SELECT id, email, full_name FROM shoppers
WHERE full_name ILIKE '%rao%' ESCAPE '\' OR email ILIKE '%rao%' ESCAPE '\' OR phone ILIKE '%rao%' ESCAPE '\'
