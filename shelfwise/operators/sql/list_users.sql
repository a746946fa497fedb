-- Accounts without password hashes (no role filter).
SELECT id, login, full_name, role FROM users
