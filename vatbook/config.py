"""Fixed vocabulary of the monthly VAT invoice close.

These values must equal what bookkeepers type in their monthly sheets and
what the accounting system expects in an imported voucher, so they are kept
together here as plain text in their natural order.
"""

from __future__ import annotations

# Period key of one close: a set of books (one company) and a calendar month.
K = ("book_id", "year", "month")

# Section markers: the first cell of a section's first row contains one of these.
# Order is the canonical order special, ordinary, input.
SECTION_MARKERS = {
    "special": "本月开出专票",   # special VAT invoices issued this month
    "ordinary": "本月开出普票",  # ordinary invoices issued this month
    "input": "本月收到进项",     # input invoices received this month
}
SECTIONS = ("special", "ordinary", "input")
SALES_SECTIONS = ("special", "ordinary")

# Invoice type labels written into split details, per section.
INVOICE_TYPES = {"special": "专票", "ordinary": "普票", "input": "进项"}

# Subtotal / total / statistics / summary keywords; a name containing any is not an invoice.
SUMMARY_KEYWORDS = ("小计", "合计", "统计", "汇总")

# Name of the appended section total row.
TOTAL_ROW_NAME = "合计"

# Sheet column headers of an invoice section, in the standard order, with our field names.
INVOICE_HEADERS = (
    ("单位名称", "party_name"),    # counterparty
    ("日期", "invoice_date"),      # date
    ("发票张数", "invoice_count"), # invoice count
    ("发票号", "invoice_no"),      # invoice number
    ("单票合计", "gross"),         # total with tax
    ("金额", "net"),               # net amount
    ("税额", "tax"),               # tax
    ("备注", "remark"),            # remark
)
HEADER_NAME_CELL = "单位名称"
HEADER_DATE_CELL = "日期"
AMOUNT_FIELDS = ("gross", "net", "tax", "invoice_count")

# Highlight colours that exclude a row (yellow, green), tested on the fill of the 6th cell.
HIGHLIGHT_COLOURS = ("FFFF00", "92D050")
HIGHLIGHT_CELL_INDEX = 6  # 1-based: column F

# How many rows from a section's marker row (inclusive) may hold its header.
HEADER_SEARCH_ROWS = 5

# Ledger accounts used in the receivables voucher.
ACCOUNT_RECEIVABLE = "122"        # accounts receivable
ACCOUNT_REVENUE = "501"           # sales revenue
ACCOUNT_OUTPUT_VAT = "2210102"    # output VAT
DEBIT_COUNTER_ACCOUNT = "501,2210102"

# Memo labels, each preceded by the unpadded month number and 月.
MEMO_RECEIVABLE = "应收账款"
MEMO_REVENUE = "销售收入"
MEMO_OUTPUT_VAT = "销项税"

# Voucher header constants.
VOUCHER_TYPE = "记"
PREPARER = "1"
REVIEWER = "4"
BOOKKEEPER = "4"

# The 73 voucher import fields, in template order.
VOUCHER_FIELDS = (
    "会计期间", "凭证类别字", "凭证类别排序号", "凭证编号", "行号", "制单日期",
    "附单据数", "制单人", "审核人", "记账人", "记账标志", "出纳人", "凭证标志",
    "凭证头自定义项1", "凭证头自定义项2", "摘要", "科目编码", "币种", "借方金额",
    "贷方金额", "外币借方金额", "外币贷方金额", "汇率", "数量借方", "数量贷方",
    "结算方式编码", "票号", "票号发生日期", "部门编码", "职员编码", "客户编码",
    "供应商编码", "项目编码", "项目大类编码", "业务员", "对方科目编码", "银行帐两清标志",
    "往来帐两清标志", "是否核销", "外部凭证帐套号", "外部凭证会计年度", "外部凭证系统名称",
    "外部凭证系统版本号", "外部凭证制单日期", "外部凭证会计期间", "外部凭证业务类型",
    "外部凭证业务号", "日期", "标志", "外部凭证单据号", "凭证是否可修改", "凭证分录是否可增删",
    "凭证合计金额是否保值", "分录数值是否可修改", "分录科目是否可修改", "分录受控科目可用状态",
    "分录往来项是否可修改", "分录部门是否可修改", "分录项目是否可修改", "分录往来项是否必输",
    "自定义字段1", "自定义字段2", "自定义字段3", "自定义字段4", "自定义字段5",
    "自定义字段6", "自定义字段7", "自定义字段8", "自定义字段9", "自定义字段10",
    "现金项目编号", "现金借方", "现金贷方",
)

# Voucher fields that are 0/1 flags; blanked when 0 on posting export, 0 on draft.
VOUCHER_FLAG_FIELDS = (
    "银行帐两清标志", "往来帐两清标志", "是否核销",
    "凭证是否可修改", "凭证分录是否可增删", "凭证合计金额是否保值",
    "分录数值是否可修改", "分录科目是否可修改", "分录受控科目可用状态",
    "分录往来项是否可修改", "分录部门是否可修改", "分录项目是否可修改",
    "分录往来项是否必输",
)

# Export headers of the ledgers, unmatched list and masters.
LEDGER_HEADERS = {
    "party_name": "单位名称", "gross": "单票合计", "net": "金额",
    "tax": "税额", "invoice_count": "发票张数",
}
CUSTOMER_HEADERS = {
    "code": "客户编号", "name": "客户名称", "short_name": "客户简称", "parent_name": "总公司全称",
}
SUPPLIER_HEADERS = {"code": "供应商编号", "name": "供应商名称", "short_name": "供应商简称"}

# Alias roles of a customer record, in priority order.
ALIAS_ROLES = ("name", "short_name", "parent_name")

# VAT rate bands reported separately by the rate mix report.
VAT_RATE_BANDS = ("0.13", "0.09", "0.06", "0.03", "0.01")

# Close statuses.
STATUS_OK = "ok"
STATUS_BAD_MONTH = "bad_month"
STATUS_MISSING_SHEET = "missing_sheet"
STATUS_MISSING_HEADER = "missing_header"
STATUS_NO_SECTIONS = "no_sections"
