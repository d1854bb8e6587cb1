-- Public profile fields of every shopper.
SELECT id, email, full_name, profile_image, phone, status, created_at, last_login FROM shoppers
