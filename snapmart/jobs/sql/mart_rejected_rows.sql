SELECT employee_id, full_name, reasons FROM (${rejected_employees})
